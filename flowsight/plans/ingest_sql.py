"""Reference SQL (DuckDB) for the ingest jobs in ``ingest``."""

from flowsight.schemas import PACKET_FIELDS

DISCOVER_CAPTURES = """
select file_id, folder, file_name, size_bytes, folder || '/' || file_name as path,
  row_number() over (order by folder || '/' || file_name, file_id)::int as rank
from capture_files
where folder in ('data/raw', 'data/raw2') and file_name like '%.pcap'
"""

_SQL_TYPES = {"LongType()": "bigint", "IntegerType()": "integer", "DoubleType()": "double",
              "StringType()": "varchar"}


def _typed(i: int, name: str, dtype) -> tuple[str, str]:
    t = f"nullif(f[{i + 1}], '')"
    kind = repr(dtype)
    if kind == "StringType()":
        return f"{t} as {name}", "true"
    if kind == "DoubleType()":
        ok = f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
        return f"case when {ok} then try_cast({t} as double) end as {name}", f"({t} is null or {ok})"
    sql_type = _SQL_TYPES[kind]
    val = (f"case when regexp_full_match({t}, '[0-9]+(\\.0)?') then "
           f"try_cast(regexp_replace({t}, '\\.0$', '') as {sql_type}) end")
    return f"{val} as {name}", f"({t} is null or {val} is not null)"


_FIELDS = [_typed(i, n, d) for i, (n, d, _) in enumerate(PACKET_FIELDS)]

JUDGED_LINES = f"""
with l as (
  select x.file_id, x.line_no, x.line,
    case when starts_with(c1, chr(65279)) then substr(c1, 2) else c1 end as clean
  from (select *, case when ends_with(line, chr(13)) then substr(line, 1, length(line) - 1) else line end as c1
        from capture_csv_lines) x
  join capture_files f on f.file_id = x.file_id and ends_with(f.file_name, '.csv')
), s as (select *, string_split(clean, ',') as f from l)
select file_id, line_no, line, len(f)::int as field_count,
  (len(f) = {len(PACKET_FIELDS)} and {' and '.join(ok for _, ok in _FIELDS)}) as good,
  {', '.join(v for v, _ in _FIELDS)}
from s where f[1] <> 'frame.number'
"""

READ_PACKET_CSV = f"""
select file_id, line_no, {', '.join(n for n, _, _ in PACKET_FIELDS)}
from ({JUDGED_LINES}) j where good
"""

CSV_QUARANTINE = f"""
select file_id, line_no, line, field_count from ({JUDGED_LINES}) j where not good
"""

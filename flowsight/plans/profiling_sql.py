"""Reference SQL (DuckDB) for the profiling jobs in ``profiling``."""

from flowsight.plans.flows_sql import REDUCED_GOLD
from flowsight.schemas import PROFILE_FEATURES

_FEATURES = PROFILE_FEATURES
_FEATURE_LIST = ", ".join(f"('{c}', {i})" for i, c in enumerate(_FEATURES))


def _long(table: str) -> str:
    """(flow_id, label, feature, value) rows of every feature, NULL values kept."""
    return " union all ".join(
        f"select flow_id, label, '{c}' as feature, {c} + 0.0 as value from {table}" for c in _FEATURES
    )


def _describe(table: str) -> str:
    return f"""
with l as ({_long(table)}),
f(feature, pos) as (values {_FEATURE_LIST})
select f.feature,
  count(l.value)::bigint as count,
  avg(l.value) as mean,
  stddev_samp(l.value) as std,
  min(l.value) as min,
  quantile_cont(l.value, 0.25) as q25,
  quantile_cont(l.value, 0.5) as q50,
  quantile_cont(l.value, 0.75) as q75,
  max(l.value) as max,
  case when count(l.value) < 3 then null when min(l.value) = max(l.value) then 0.0
       else skewness(l.value) end as skewness,
  case when count(l.value) < 4 then null when min(l.value) = max(l.value) then 0.0
       else kurtosis(l.value) end as kurtosis,
  count(*) filter (where l.value = 0)::bigint as zeros,
  count(*) filter (where l.value is null)::bigint as nulls
from f left join l on l.feature = f.feature
group by f.feature, f.pos order by f.pos
"""


DESCRIBE_FEATURES = _describe("flow_features")

GOLD_FEATURE_DESCRIBE = _describe(f"({REDUCED_GOLD})")

SHAPE_FLAGS = f"""
select feature, skewness, kurtosis, abs(skewness) > 2 as high_skew, kurtosis > 5 as heavy_tail
from ({DESCRIBE_FEATURES}) d
"""

_PAIRS = " union all ".join(
    f"""select '{a}' as feature_a, '{b}' as feature_b,
  case when regr_count({a}, {b}) >= 2 and regr_sxx({a}, {b}) > 0 and regr_syy({a}, {b}) > 0
       then regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) end as r,
  {i} as pa, {j} as pb
from flow_features"""
    for i, a in enumerate(_FEATURES) for j, b in enumerate(_FEATURES)
)

FEATURE_CORRELATIONS = f"select feature_a, feature_b, r from ({_PAIRS}) p"

CORRELATED_PAIRS = f"""
select feature_a as feature_1, feature_b as feature_2, r as correlation
from ({_PAIRS}) p where pa < pb and abs(r) > 0.8
"""

FEATURE_MIDRANKS = f"""
with l as (select feature, value from ({_long('flow_features')}) x where value is not null),
c as (select feature, value, count(*)::bigint as rows from l group by feature, value)
select feature, value, rows,
  (coalesce(sum(rows) over (partition by feature order by value
                            rows between unbounded preceding and 1 preceding), 0))::bigint as below,
  coalesce(sum(rows) over (partition by feature order by value
                           rows between unbounded preceding and 1 preceding), 0) + (rows + 1) / 2.0
    as midrank
from c
"""

IQR_OUTLIERS = f"""
with l as (select feature, value from ({_long('flow_features')}) x where value is not null),
q as (select feature, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3,
             count(*) as n, count(distinct value) as d
      from l group by feature),
f as (select feature, q1, q3, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower,
             q3 + 1.5 * (q3 - q1) as upper, n from q where d > 2)
select f.feature, f.q1, f.q3, f.iqr, f.lower, f.upper,
  count(*) filter (where l.value < f.lower or l.value > f.upper)::bigint as outlier_count,
  100.0 * count(*) filter (where l.value < f.lower or l.value > f.upper) / f.n as outlier_pct,
  100.0 * count(*) filter (where l.value < f.lower or l.value > f.upper) / f.n > 10 as high
from f join l on l.feature = f.feature
group by f.feature, f.q1, f.q3, f.iqr, f.lower, f.upper, f.n
"""

SAMPLE_PER_FEATURE = f"""
with l as (select feature, flow_id, value, md5('42:' || feature || ':' || flow_id) as h
           from ({_long('flow_features')}) x where value is not null)
select feature, flow_id, value from (
  select *, row_number() over (partition by feature order by h, flow_id) as r from l
) s where r <= 5000
"""

_STATS = ", ".join(
    f"avg(coalesce({c}, 0)) as m_{c}, stddev_pop(coalesce({c}, 0)) as s_{c}" for c in _FEATURES
)

STANDARDIZE_FEATURES = f"""
with s as (select {_STATS} from flow_features)
select flow_id, {", ".join(
    f"case when s_{c} = 0 or s_{c} is null then 0.0 else (coalesce({c}, 0) - m_{c}) / s_{c} end as {c}"
    for c in _FEATURES)}
from flow_features, s
"""

CLASS_DISTRIBUTION = """
select label, count(*)::bigint as rows,
  row_number() over (order by count(*) desc, label)::int as rank,
  sum(count(*)) over ()::bigint as total_rows,
  count(*) over ()::bigint as classes
from flow_features group by label
"""

SELECT_FEATURE_PRESET = """
select flow_id, log_packet_count, duration, bytes_per_second, ttl_mean, ttl_std, window_std,
  is_burst, label
from flow_features
"""

EXPORT_FEATURES_CSV = "select * from flow_features"

ENCODE_LABELS = """
select label, (row_number() over (order by label) - 1)::int as index, count(*)::bigint as rows
from flow_features group by label
"""

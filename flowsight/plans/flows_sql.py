"""Reference SQL (DuckDB) for the packet-table jobs in ``flows``.

Each constant states, over views named after the input tables, what one
job returns; the tests run it next to the Spark job and compare.
"""

from flowsight.schemas import PACKET_COLUMNS

NORMALIZED_PACKETS = """
select file_id, frame_number, frame_time_epoch, frame_len,
       ip_src as src_ip, ip_dst as dst_ip, ip_proto as protocol,
       coalesce(tcp_srcport, udp_srcport) as src_port,
       coalesce(tcp_dstport, udp_dstport) as dst_port,
       tcp_flags, ip_ttl, tcp_window_size,
       tcp_options_mss_val as mss,
       tcp_options_sack_perm is not null as sack
from packets
where ip_src is not null and ip_dst is not null
"""

KEYED_PACKETS = f"""
select *,
  case when src_ip < dst_ip
       then src_ip || ':' || coalesce(cast(src_port as varchar), '0') || '-' ||
            dst_ip || ':' || coalesce(cast(dst_port as varchar), '0') || '-' ||
            coalesce(cast(protocol as varchar), '0')
       else dst_ip || ':' || coalesce(cast(dst_port as varchar), '0') || '-' ||
            src_ip || ':' || coalesce(cast(src_port as varchar), '0') || '-' ||
            coalesce(cast(protocol as varchar), '0')
  end as session_id
from ({NORMALIZED_PACKETS}) n
"""

SESSION_KEY = f"select file_id, frame_number, session_id from ({KEYED_PACKETS}) k"

CLASSIFY_FLAGS = """
select tcp_flags, count(*)::bigint as frames,
  tcp_flags in ('0x0002') as is_syn,
  tcp_flags in ('0x0010', '0x0011', '0x0012', '0x0018', '0x0019') as is_ack,
  tcp_flags in ('0x0001', '0x0011', '0x0019') as is_fin,
  tcp_flags in ('0x0004', '0x0014') as is_rst,
  tcp_flags in ('0x0018', '0x0019') as is_psh,
  tcp_flags in ('0x0012') as is_synack,
  tcp_flags in ('0x0010') as is_bare_ack
from packets where tcp_flags is not null group by tcp_flags
"""

SESSIONS = f"""
select session_id,
  first(src_ip order by frame_time_epoch, file_id, frame_number) as src_ip,
  first(dst_ip order by frame_time_epoch, file_id, frame_number) as dst_ip,
  first(src_port order by frame_time_epoch, file_id, frame_number) as src_port,
  first(dst_port order by frame_time_epoch, file_id, frame_number) as dst_port,
  protocol,
  min(frame_time_epoch) as start_time,
  max(frame_time_epoch) as end_time,
  max(frame_time_epoch) - min(frame_time_epoch) as duration,
  count(*)::bigint as packet_count,
  sum(frame_len)::bigint as total_bytes,
  avg(frame_len)::double as avg_packet_size,
  count(*) filter (where tcp_flags in ('0x0002'))::bigint as syn_count,
  count(*) filter (where tcp_flags in ('0x0010', '0x0011', '0x0012', '0x0018', '0x0019'))::bigint as ack_count,
  count(*) filter (where tcp_flags in ('0x0001', '0x0011', '0x0019'))::bigint as fin_count,
  count(*) filter (where tcp_flags in ('0x0004', '0x0014'))::bigint as rst_count,
  count(*) filter (where tcp_flags in ('0x0018', '0x0019'))::bigint as psh_count,
  (count(*) filter (where tcp_flags = '0x0002') > 0 and count(*) filter (where tcp_flags = '0x0012') > 0
     and count(*) filter (where tcp_flags = '0x0010') > 0) as handshake_complete,
  count(*) filter (where tcp_flags in ('0x0001', '0x0011', '0x0019')) > 0 as proper_close,
  avg(ip_ttl)::double as ttl_mean,
  stddev_samp(ip_ttl)::double as ttl_std,
  avg(tcp_window_size)::double as window_mean,
  stddev_samp(tcp_window_size)::double as window_std,
  max(mss) as mss,
  coalesce(bool_or(sack), false) as sack_permitted
from ({KEYED_PACKETS}) k
group by session_id, protocol
"""

HANDSHAKE_SUMMARY = f"""
select count(*)::bigint as total_sessions,
  count(*) filter (where handshake_complete)::bigint as complete,
  (count(*) - count(*) filter (where handshake_complete))::bigint as incomplete,
  round(100.0 * count(*) filter (where handshake_complete) / nullif(count(*), 0), 2)::double as percent_complete
from ({SESSIONS}) s
"""

TOP_SYN_SESSIONS = f"""
select row_number() over (order by packet_count desc, session_id, protocol)::int as rank,
  session_id, packet_count, syn_count, ack_count, handshake_complete
from ({SESSIONS}) s where syn_count > 0
order by packet_count desc, session_id, protocol limit 10
"""

GOLD_FEATURES = f"""
select session_id as flow_id,
  log10(packet_count + 1) as log_packet_count,
  duration,
  packet_count / nullif(duration, 0) as packets_per_second,
  total_bytes / nullif(duration, 0) as bytes_per_second,
  avg_packet_size,
  syn_count / packet_count as syn_ratio,
  ack_count / packet_count as ack_ratio,
  rst_count / packet_count as rst_ratio,
  fin_count / packet_count as fin_ratio,
  handshake_complete, proper_close, ttl_mean, ttl_std, window_mean, window_std,
  mss is not null as mss_present,
  sack_permitted as sack_present,
  packet_count / nullif(duration, 0) > 100 as is_burst
from ({SESSIONS}) s
"""

RULE_LABELS = f"""
select session_id as flow_id,
  case
    when not handshake_complete and syn_count > 0 and packet_count < 10 then 'malicious'
    when not handshake_complete and syn_count = 0 and packet_count > 100 and duration > 60 then 'malicious'
    when packet_count > 10000 and duration > 0 then 'malicious'
    when rst_count > 0 and packet_count < 5 then 'malicious'
    when not handshake_complete and syn_count = 0 and packet_count between 50 and 100 then 'suspicious'
    when handshake_complete and duration > 3600 and packet_count > 1000 then 'suspicious'
    when handshake_complete and packet_count / nullif(duration, 0) > 500 then 'suspicious'
    when not handshake_complete and syn_count = 0 and packet_count between 10 and 50 then 'suspicious'
    when handshake_complete and proper_close and duration between 0.1 and 600
         and packet_count between 5 and 1000 then 'benign'
    when handshake_complete and packet_count between 3 and 50 and duration < 10 then 'benign'
    when packet_count = 1 then 'background'
    when not handshake_complete and packet_count between 2 and 5 and duration < 1 then 'background'
    else 'suspicious'
  end as label,
  case
    when not handshake_complete and syn_count > 0 and packet_count < 10 then 'R1'
    when not handshake_complete and syn_count = 0 and packet_count > 100 and duration > 60 then 'R2'
    when packet_count > 10000 and duration > 0 then 'R3'
    when rst_count > 0 and packet_count < 5 then 'R4'
    when not handshake_complete and syn_count = 0 and packet_count between 50 and 100 then 'R5'
    when handshake_complete and duration > 3600 and packet_count > 1000 then 'R6'
    when handshake_complete and packet_count / nullif(duration, 0) > 500 then 'R7'
    when not handshake_complete and syn_count = 0 and packet_count between 10 and 50 then 'R8'
    when handshake_complete and proper_close and duration between 0.1 and 600
         and packet_count between 5 and 1000 then 'R9'
    when handshake_complete and packet_count between 3 and 50 and duration < 10 then 'R10'
    when packet_count = 1 then 'R11'
    when not handshake_complete and packet_count between 2 and 5 and duration < 1 then 'R12'
    else 'R13'
  end as rule_id,
  protocol as _protocol
from ({SESSIONS}) s
"""

LABEL_FLOWS = f"select flow_id, label, rule_id from ({RULE_LABELS}) r"

LABELED_SESSIONS = f"""
select s.session_id, s.protocol, s.src_ip, s.dst_ip, s.dst_port, s.packet_count, s.duration,
       l.label, l.rule_id
from ({SESSIONS}) s join ({LABEL_FLOWS}) l on s.session_id = l.flow_id
"""

LABEL_SUMMARY = f"""
select label,
  (case label when 'malicious' then 1 when 'suspicious' then 2 when 'benign' then 3
              when 'background' then 4 end)::int as severity_rank,
  count(*)::bigint as flows,
  round(100.0 * count(*) / sum(count(*)) over (), 2)::double as share_pct,
  round(avg(packet_count), 0)::double as avg_packets,
  round(avg(duration), 0)::double as avg_duration,
  min(packet_count) as min_packets,
  max(packet_count) as max_packets
from ({LABELED_SESSIONS}) j group by label
"""

LABEL_CONTRAST = f"""
select w.label, count(j.label)::bigint as flows,
  round(avg(j.duration), 0)::double as avg_duration,
  round(avg(j.packet_count), 0)::double as avg_packets
from (values ('benign'), ('suspicious')) w(label)
left join ({LABELED_SESSIONS}) j on j.label = w.label
group by w.label
"""

RULE_HIT_COUNTS = f"""
select r.rule_id, r.label, coalesce(h.sessions, 0)::bigint as sessions
from (values ('R1', 'malicious', 1), ('R2', 'malicious', 2), ('R3', 'malicious', 3),
             ('R4', 'malicious', 4), ('R5', 'suspicious', 5), ('R6', 'suspicious', 6),
             ('R7', 'suspicious', 7), ('R8', 'suspicious', 8), ('R9', 'benign', 9),
             ('R10', 'benign', 10), ('R11', 'background', 11), ('R12', 'background', 12),
             ('R13', 'suspicious', 13)) r(rule_id, label, position)
left join (select rule_id, count(*) as sessions from ({LABEL_FLOWS}) l group by rule_id) h
  on h.rule_id = r.rule_id
order by r.position
"""

SESSIONS_LABELED = f"""
select s.*, l.label
from ({SESSIONS}) s
join ({RULE_LABELS}) l on l.flow_id = s.session_id and l._protocol is not distinct from s.protocol
"""

PORT_LABEL_MIX = f"""
select protocol, dst_port, count(*)::bigint as flows,
  count(*) filter (where label = 'malicious')::bigint as malicious,
  count(*) filter (where label = 'suspicious')::bigint as suspicious,
  count(*) filter (where label = 'benign')::bigint as benign,
  count(*) filter (where label = 'background')::bigint as background
from ({SESSIONS_LABELED}) s group by protocol, dst_port
"""

TRAFFIC_BY_HOUR = f"""
select make_timestamp(cast(floor(start_time / 3600) * 3600 as bigint) * 1000000) as hour_start,
  label, count(*)::bigint as flows, sum(packet_count)::bigint as packets
from ({SESSIONS_LABELED}) s group by 1, 2
"""

TOP_MALICIOUS_SOURCES = f"""
select row_number() over (order by count(*) desc, src_ip)::int as rank,
  src_ip, count(*)::bigint as flows, count(distinct dst_ip)::bigint as destinations,
  sum(packet_count)::bigint as packets
from ({SESSIONS_LABELED}) s where label = 'malicious'
group by src_ip order by flows desc, src_ip limit 20
"""

VALIDATE_LAYERS = f"""
select 'bronze_frame_repeat' as rule,
  (count(*) - (select count(*) from (select distinct file_id, frame_number from packets)))::bigint
  as violations from packets
union all
select 'bronze_missing_address', count(*) filter (where ip_src is null or ip_dst is null)::bigint from packets
union all
select 'silver_key_repeat', (count(*) - count(distinct session_id))::bigint from ({SESSIONS}) s
union all
select 'silver_missing_address', count(*) filter (where src_ip is null or dst_ip is null)::bigint from ({SESSIONS}) s
"""

LAYER_SUMMARY = f"""
select 'bronze' as layer, count(*)::bigint as rows from packets
union all select 'silver', count(*)::bigint from ({SESSIONS}) s
union all select 'gold', count(*)::bigint from ({GOLD_FEATURES}) g
"""

CAPTURE_TIME_QUALITY = """
with f as (
  select file_id, frame_number, max(frame_time_epoch) as t_max, min(frame_time_epoch) as t_min
  from packets group by file_id, frame_number
), r as (
  select *, max(t_max) over (partition by file_id order by frame_number
                             rows between unbounded preceding and 1 preceding) as lower_max
  from f
)
select p.file_id, p.frames, r2.distinct_frames, r2.out_of_order, p.zero_time, p.first_time, p.last_time
from (select file_id, count(*)::bigint as frames,
             count(*) filter (where frame_time_epoch = 0)::bigint as zero_time,
             min(case when frame_time_epoch > 0 then frame_time_epoch end) as first_time,
             max(case when frame_time_epoch > 0 then frame_time_epoch end) as last_time
      from packets group by file_id) p
join (select file_id, count(*)::bigint as distinct_frames,
             count(*) filter (where t_min < lower_max)::bigint as out_of_order
      from r group by file_id) r2 on p.file_id = r2.file_id
"""

DUPLICATE_CAPTURES = """
with d as (
  select distinct file_id, frame_number, frame_time_epoch, frame_len, ip_src, ip_dst, ip_ttl,
    ip_proto, tcp_srcport, tcp_dstport, tcp_len, tcp_flags, tcp_window_size, tcp_seq, tcp_ack,
    tcp_options_mss_val, tcp_options_sack_perm, udp_srcport, udp_dstport
  from packets
), n as (
  select d.file_id, c.file_name, count(*) as frames
  from d join capture_files c on c.file_id = d.file_id group by d.file_id, c.file_name
), pairs as (
  select a.file_name, a.file_id as file_id_a, b.file_id as file_id_b, a.frames
  from n a join n b on a.file_name = b.file_name and a.file_id < b.file_id and a.frames = b.frames
)
select p.file_name, p.file_id_a, p.file_id_b, p.frames::bigint as frames from pairs p
where not exists (
  select frame_number, frame_time_epoch, frame_len, ip_src, ip_dst, ip_ttl, ip_proto, tcp_srcport,
    tcp_dstport, tcp_len, tcp_flags, tcp_window_size, tcp_seq, tcp_ack, tcp_options_mss_val,
    tcp_options_sack_perm, udp_srcport, udp_dstport from d where d.file_id = p.file_id_a
  except
  select frame_number, frame_time_epoch, frame_len, ip_src, ip_dst, ip_ttl, ip_proto, tcp_srcport,
    tcp_dstport, tcp_len, tcp_flags, tcp_window_size, tcp_seq, tcp_ack, tcp_options_mss_val,
    tcp_options_sack_perm, udp_srcport, udp_dstport from d where d.file_id = p.file_id_b
)
"""

REDUCED_GOLD = f"""
select g.flow_id, log_packet_count, duration, bytes_per_second, syn_ratio, ack_ratio, rst_ratio,
  fin_ratio, ttl_mean, ttl_std, window_std, sack_present::double as sack_present,
  is_burst::double as is_burst, l.label
from ({GOLD_FEATURES}) g join ({LABEL_FLOWS}) l on g.flow_id = l.flow_id
"""

LABEL_COUNTS = f"select label, count(*)::bigint as flows from ({LABEL_FLOWS}) l group by label"

_FOLDER_PACKETS = "select c.folder, p.* from packets p join capture_files c on c.file_id = p.file_id"

LABEL_SUMMARY_BY_FOLDER = (
    "with packets as (" + _FOLDER_PACKETS + "), "
    + "keyed as (" + KEYED_PACKETS.replace("select file_id, frame_number", "select folder, file_id, frame_number", 1)
    + "), s as (" + SESSIONS.split(f"from ({KEYED_PACKETS}) k")[0]
    .replace("select session_id,", "select folder, session_id,", 1)
    + " from keyed k group by folder, session_id, protocol), "
    + "l as (" + RULE_LABELS.split(f"from ({SESSIONS}) s")[0].replace("select session_id as flow_id,",
                                                                        "select folder, session_id as flow_id,", 1)
    + " , packet_count from s) "
    + "select folder, label, count(*)::bigint as flows, sum(packet_count)::bigint as packets "
    + "from l group by folder, label"
)

_KEYED_WHOLE_FRAMES = KEYED_PACKETS.replace("\nfrom packets\n", ", packets as frame\nfrom packets\n")

MALICIOUS_FRAMES = f"""
select r.flow_id as session_id, r.rule_id, unnest(k.frame)
from ({RULE_LABELS}) r
join ({_KEYED_WHOLE_FRAMES}) k on k.session_id = r.flow_id and k.protocol is not distinct from r._protocol
where r.label = 'malicious'
"""

_EACH_FRAME_ONCE = f"""
select min(p.file_id) as file_id, {", ".join(PACKET_COLUMNS)}
from packets p left join capture_files c on c.file_id = p.file_id
group by {", ".join(PACKET_COLUMNS)}, c.file_name, case when c.file_name is null then p.file_id end
"""

_SIZED_LABELS = RULE_LABELS.replace("protocol as _protocol", "protocol as _protocol, packet_count")

DEDUPE_LABEL_IMPACT = f"""
select b.label as label_before, a.label as label_after, count(*)::bigint as flows,
       sum(b.packet_count - a.packet_count)::bigint as frames_removed
from ({_SIZED_LABELS}) b
join ({_SIZED_LABELS.replace("""
from packets
""", f"""
from ({_EACH_FRAME_ONCE}) packets
""")}) a on a.flow_id = b.flow_id and a._protocol is not distinct from b._protocol
group by 1, 2
"""

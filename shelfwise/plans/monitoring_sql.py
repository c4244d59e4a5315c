"""DuckDB SQL equivalents of the monitoring queries."""

from shelfwise.plans.common_sql import pairs

_TOPIC_METRIC_PREFIX = "kafka_server_brokertopicmetrics_"

_CLEAN_SAMPLES_CTE = f"""labelled AS (
    SELECT metric, coalesce({pairs("labels", ",")}, '') AS label_text,
        coalesce(labels['topic'], '') AS topic, coalesce(labels['instance'], '') AS instance,
        coalesce(labels['cluster'], '') AS cluster, ts, sample_value
    FROM metric_samples
), usable AS (
    SELECT * EXCLUDE (sample_value), epoch_us(ts) AS micros, max(sample_value) AS value
    FROM labelled WHERE isfinite(sample_value) GROUP BY ALL)"""

_LAGGED_SAMPLES_CTE = f"""{_CLEAN_SAMPLES_CTE}, linked AS (
    SELECT *, (micros - lag(micros) OVER in_time) / 1e6 AS pause,
        lag(value) OVER in_time AS previous
    FROM usable WINDOW in_time AS (PARTITION BY metric, label_text ORDER BY ts))"""


def _expand_evaluation_times(step: int, window_seconds: int) -> str:
    """Build SQL pairing clean samples with each evaluation time ``t`` whose window contains them.

    ``t`` is in epoch microseconds.
    """
    step_us = step * 1_000_000
    window_us = window_seconds * 1_000_000
    return f"""(FROM (
        SELECT *, unnest(range(micros // {step_us} * {step_us}, micros + {window_us}, {step_us})) AS t
        FROM usable) WHERE t >= micros)"""


def _rates_cte(step: int = 15) -> str:
    return f"""ranged AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, label_text, t ORDER BY ts) AS previous
    FROM {_expand_evaluation_times(step, 60)} WHERE ends_with(metric, '_total')
), measured AS (
    SELECT metric, label_text, topic, instance, t,
        sum(if(value < previous, value, value - previous)) AS increase,
        max(micros) - min(micros) AS span, span / (count(*) - 1) AS gap,
        min(micros) - (t - 60000000) AS head, t - max(micros) AS tail,
        arg_min(value, ts) AS earliest
    FROM ranged GROUP BY metric, label_text, topic, instance, t HAVING count(*) >= 2
), rates AS (
    SELECT *, to_timestamp(t // 1000000) AS eval_ts,
        increase * (span
            + least(if(10 * head >= 11 * gap, gap / 2, head),
                if(increase > 0, span * earliest / increase, NULL))
            + if(10 * tail >= 11 * gap, gap / 2, tail)) / span / 60 AS rate
    FROM measured)"""


_GAUGES_CTE = f"""gauges AS (
    SELECT label_text, cluster, to_timestamp(t // 1000000) AS eval_ts, arg_max(value, ts) AS gauge,
        max(ts) AS sample_ts
    FROM {_expand_evaluation_times(15, 300)}
    WHERE metric = 'kafka_controller_kafkacontroller_activecontrollercount' GROUP BY ALL)"""

BROKER_METRIC_EXPORT = r"""
WITH named AS MATERIALIZED (
    SELECT *, row_number() OVER () AS reading_no,
        lower(regexp_replace(raw_name, pattern, 'kafka_\1_\2_\3')) AS metric
    FROM broker_readings,
        (VALUES ('^kafka.(server|network)<type=(.+), name=(.+)><>Value$')) rule(pattern)
    WHERE regexp_matches(raw_name, pattern)
), all_labels AS (
    SELECT reading_no, lower(key) AS name, max(value) AS value
    FROM (SELECT reading_no, unnest(map_entries(labels), recursive := true) FROM named)
    WHERE lower(key) <> 'kafka_id' GROUP BY ALL
    UNION ALL SELECT reading_no, 'kafka_id', '1' FROM named)
SELECT metric, 'GAUGE' AS metric_type,
    string_agg(name || '=' || value, ',' ORDER BY name) AS label_text, ts, sample_value
FROM named JOIN all_labels USING (reading_no) GROUP BY reading_no, metric, ts, sample_value
"""

BROKER_DASHBOARD = f"""
WITH {_CLEAN_SAMPLES_CTE}, {_rates_cte()}, {_GAUGES_CTE}
SELECT panel, if(panel = 'messagesin', topic, '') AS legend, eval_ts, sum(rate) AS panel_value
FROM rates JOIN unnest(['messagesin', 'bytesin', 'bytesout']) panels(panel)
    ON metric = '{_TOPIC_METRIC_PREFIX}' || panel || '_total'
GROUP BY ALL
UNION ALL SELECT 'controllers', label_text, eval_ts, gauge FROM gauges
"""

COUNTER_RATES = f"WITH {_CLEAN_SAMPLES_CTE}, {_rates_cte()} SELECT metric, label_text, eval_ts, rate FROM rates"

MESSAGE_RATE_BY_TOPIC = f"""
WITH {_CLEAN_SAMPLES_CTE}, {_rates_cte()}
SELECT topic, eval_ts, sum(rate) AS rate, count(*) AS series
FROM rates WHERE metric = '{_TOPIC_METRIC_PREFIX}messagesin_total' GROUP BY ALL
"""

BYTE_RATES = f"""
WITH {_CLEAN_SAMPLES_CTE}, {_rates_cte()}
SELECT eval_ts, sum(rate) FILTER (metric = '{_TOPIC_METRIC_PREFIX}bytesin_total') AS bytes_in,
    sum(rate) FILTER (metric = '{_TOPIC_METRIC_PREFIX}bytesout_total') AS bytes_out
FROM rates GROUP BY eval_ts HAVING coalesce(bytes_in, bytes_out) IS NOT NULL
"""

LATEST_CONTROLLER_GAUGE = (
    f"WITH {_CLEAN_SAMPLES_CTE}, {_GAUGES_CTE} SELECT * EXCLUDE (cluster) FROM gauges"
)

CONTROLLER_FAULT_PERIODS = f"""
WITH {_CLEAN_SAMPLES_CTE}, {_GAUGES_CTE}, faults AS (
    SELECT cluster, eval_ts, sum(gauge) AS controllers FROM gauges
    GROUP BY ALL HAVING controllers <> 1
), anchored AS (
    SELECT *, epoch(eval_ts)
        - 15 * row_number() OVER (PARTITION BY cluster, controllers ORDER BY eval_ts) AS anchor
    FROM faults)
SELECT cluster, min(eval_ts) AS first_ts, max(eval_ts) AS last_ts, controllers,
    count(*) AS evaluations
FROM anchored GROUP BY cluster, controllers, anchor
"""

BROKER_DOWNTIME_PERIODS = f"""
WITH {_CLEAN_SAMPLES_CTE}, scrapes AS (
    SELECT *, count_if(value <> 0) OVER in_time AS successes, lead(ts) OVER in_time AS next_ts
    FROM usable WHERE metric = 'up' WINDOW in_time AS (PARTITION BY label_text ORDER BY ts))
SELECT label_text, row_number() OVER (PARTITION BY label_text ORDER BY successes) AS period_no,
    min(ts) AS down_from, arg_max_null(next_ts, ts) AS back_at, count(*) AS failed_scrapes
FROM scrapes WHERE value = 0 GROUP BY label_text, successes
"""

STREAM_COUNTER_RATES = f"""
WITH {_CLEAN_SAMPLES_CTE}, {_rates_cte(step=60)}
SELECT metric, instance, eval_ts, sum(rate) AS rate, count(*) AS series FROM rates GROUP BY ALL
"""

METRIC_SERIES_HEALTH = f"""
WITH {_LAGGED_SAMPLES_CTE}, all_series AS (
    SELECT metric, label_text, count(*) AS raw_rows FROM labelled GROUP BY ALL)
SELECT metric, label_text, raw_rows, count(ts) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (pause > 22.5) AS gaps, max(pause) AS longest_gap_seconds,
    if(ends_with(metric, '_total'), count(*) FILTER (value < previous), NULL) AS resets
FROM all_series LEFT JOIN linked USING (metric, label_text) GROUP BY metric, label_text, raw_rows
"""

METRIC_ROLLUP = f"""
WITH {_LAGGED_SAMPLES_CTE}
SELECT metric, label_text, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS samples,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_max(value, ts) AS end_value,
    if(ends_with(metric, '_total'),
        coalesce(sum(if(value < previous, value, value - previous)), 0), NULL) AS increase
FROM linked GROUP BY metric, label_text, bucket_start
"""

TOPIC_THROUGHPUT = """
WITH sent AS (
    SELECT 'product_messages' AS source, * FROM product_messages
    UNION ALL SELECT 'request_messages', * FROM request_messages
    UNION ALL SELECT 'response_messages', * FROM response_messages
), measured AS (
    SELECT *, coalesce(octet_length(payload), 0) AS bytes,
        max(msg_time) OVER (PARTITION BY source, msg_partition ORDER BY msg_offset) AS newest
    FROM sent)
SELECT source, msg_partition, time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start,
    count(*) AS messages, sum(bytes)::BIGINT AS payload_bytes, max(bytes) AS largest_bytes,
    count(*) FILTER (msg_time < newest - INTERVAL 60 SECOND) AS late_messages
FROM measured GROUP BY ALL
"""

-- Per endpoint over distinct successful requests: count, min, max, mean, median, deviation, spread.
with ok as (
    select distinct on (request_id) request_id, endpoint, elapsed_ms
    from request_log where http_status = 200 and elapsed_ms is not null
)
select endpoint, count(*) as samples, min(elapsed_ms) as min_ms, max(elapsed_ms) as max_ms,
    avg(elapsed_ms) as mean_ms, quantile_cont(elapsed_ms, 0.5) as median_ms,
    coalesce(stddev_samp(elapsed_ms), 0) as stdev_ms,
    case when max(elapsed_ms) <> 0 then (max(elapsed_ms) - min(elapsed_ms)) / max(elapsed_ms) * 100 end as spread_pct
from ok group by endpoint

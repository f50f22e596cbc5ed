-- Observations of the default series dated from 2022-02-05 to 2024-02-05 (730 days back).
with r as (
    select distinct on (response_id) * from responses
),
k as (
    select *, case when body is not null and json_valid(body) and json_type(body) = 'OBJECT'
                   then json_keys(body) end as keys
    from r
),
ok as (
    select * from k
    where not (http_status is null or http_status >= 400) and keys is not null
      and ((feed = 'prices' and not list_contains(keys, 'Error Message') and not list_contains(keys, 'Note')
            and list_contains(keys, 'Time Series (Daily)'))
        or (feed = 'news' and coalesce(json_extract_string(body, '$.status') = 'ok', false))
        or (feed = 'observations' and not list_contains(keys, 'error'))
        or feed = 'series')
),
titles as (
    select series_id, fetched_at, arg_max(series_name, response_id) as series_name
    from (
        select response_id, request_key as series_id, fetched_at,
            coalesce(json_extract_string(body, '$.seriess[0].title'), request_key) as series_name
        from k
        where feed = 'series' and http_status = 200 and keys is not null
    )
    group by series_id, fetched_at
),
elems as (
    select response_id, request_key as series_id, fetched_at, i as position,
        json_extract(body, '$.observations[' || i || ']') as o
    from (
        select *, unnest(range(cast(coalesce(json_array_length(body, '$.observations'), 0) as bigint))) as i
        from ok where feed = 'observations'
    )
),
rows_ as (
    select response_id, cast(position as integer) as position, series_id,
        case when json_exists(o, '$.date') then json_extract_string(o, '$.date') else '' end as series_date,
        json_extract_string(o, '$.value') as series_value, fetched_at
    from elems
    where json_exists(o, '$.value') and json_extract_string(o, '$.value') is not null
      and json_extract_string(o, '$.value') <> '.'
),
named as (
    select r.*, coalesce(t.series_name, r.series_id) as series_name
    from rows_ r asof left join titles t on r.series_id = t.series_id and r.fetched_at >= t.fetched_at
)
select response_id, position, series_id, series_date, series_value, series_name from named
where series_id in ('GDP', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS')
  and regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  and cast(try_strptime(series_date, '%Y-%m-%d') as date) between date '2022-02-05' and date '2024-02-05'

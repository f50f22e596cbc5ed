-- One text row per usable price response and trading day.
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
)
select response_id, request_key as symbol, d as trade_date,
    json_extract_string(body, '/Time Series (Daily)/' || d || '/1. open') as open_price,
    json_extract_string(body, '/Time Series (Daily)/' || d || '/2. high') as high_price,
    json_extract_string(body, '/Time Series (Daily)/' || d || '/3. low') as low_price,
    json_extract_string(body, '/Time Series (Daily)/' || d || '/4. close') as close_price,
    json_extract_string(body, '/Time Series (Daily)/' || d || '/5. volume') as volume,
    fetched_at
from (
    select *, unnest(json_keys(body, '/Time Series (Daily)')) as d
    from ok where feed = 'prices' and json_type(body, '/Time Series (Daily)') = 'OBJECT'
)

-- Status and message per distinct landed response; first matching rule wins.
with r as (
    select distinct on (response_id) * from responses
),
k as (
    select *, case when body is not null and json_valid(body) and json_type(body) = 'OBJECT'
                   then json_keys(body) end as keys
    from r
)
select response_id, feed, request_key, request_seq, fetched_at,
    case
        when http_status is null or http_status >= 400 then 'http_error'
        when keys is null then 'malformed'
        when feed = 'prices' then case
            when list_contains(keys, 'Error Message') then 'api_error'
            when list_contains(keys, 'Note') then 'rate_limited'
            when not list_contains(keys, 'Time Series (Daily)') then 'no_data'
            else 'ok' end
        when feed = 'news' then case when coalesce(json_extract_string(body, '$.status') = 'ok', false)
                                     then 'ok' else 'api_error' end
        when feed = 'series' then 'ok'
        when feed = 'observations' then case when list_contains(keys, 'error') then 'api_error' else 'ok' end
        else 'unknown_feed'
    end as status,
    case
        when http_status is null or http_status >= 400 or keys is null then null
        when feed = 'prices' and list_contains(keys, 'Error Message') then json_extract_string(body, '$."Error Message"')
        when feed = 'prices' and list_contains(keys, 'Note') then json_extract_string(body, '$.Note')
        when feed = 'news' and not coalesce(json_extract_string(body, '$.status') = 'ok', false)
            then json_extract_string(body, '$.message')
        when feed = 'observations' and list_contains(keys, 'error') then json_extract_string(body, '$.error')
    end as message
from k

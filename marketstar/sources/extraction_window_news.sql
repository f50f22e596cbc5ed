-- The news request window on landed rows: default symbols, one row per symbol and url from the newest
-- fetch, published 2024-01-29..2024-02-05, and per symbol the 50 newest by publication instant.
with n as (
    select * from (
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
        articles as (
            select response_id, request_key, fetched_at, i as position,
                json_extract(body, '$.articles[' || i || ']') as a
            from (
                select *, unnest(range(cast(coalesce(json_array_length(body, '$.articles'), 0) as bigint))) as i
                from ok where feed = 'news'
            )
        )
        select response_id, cast(position as integer) as position, request_key as symbol_searched,
            case when json_exists(a, '$.title') then json_extract_string(a, '$.title') else '' end as title,
            case when json_exists(a, '$.description') then json_extract_string(a, '$.description') else '' end
                as description,
            case when json_exists(a, '$.url') then json_extract_string(a, '$.url') else '' end as url,
            case when not json_exists(a, '$.source') then ''
                 when json_type(a, '$.source') = 'NULL' then null
                 when not json_exists(a, '$.source.name') then ''
                 else json_extract_string(a, '$.source.name') end as source_name,
            case when json_exists(a, '$.publishedAt') then json_extract_string(a, '$.publishedAt') else '' end
                as published_at,
            fetched_at
        from articles
    ) where symbol_searched in ('AAPL', 'MSFT', 'GOOGL', 'TSLA')
),
newest as (
    select * from (
        select *, row_number() over (partition by symbol_searched, url
                                     order by fetched_at desc, response_id desc, position asc) as rn
        from n
    ) where rn = 1
),
dated as (
    select *,
        case when regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d') as date) end as d,
        try_cast(case when regexp_matches(published_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') then published_at
                      else published_at || 'Z' end as timestamptz) as instant
    from newest
    where published_at is not null and published_at <> ''
),
ranked as (
    select *, row_number() over (partition by symbol_searched order by instant desc nulls last, url) as k
    from dated where d between date '2024-01-29' and date '2024-02-05'
)
select response_id, position, symbol_searched, title, description, url, source_name, published_at
from ranked where k <= 50

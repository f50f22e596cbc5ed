-- Distinct natural keys per warehouse table after streaming every landed response into an empty
-- staging area and warehouse.
with p as (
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
    )
),
pt as (
    select symbol, trade_date as td_text, case when regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then cast(try_strptime(trade_date, '%Y-%m-%d') as date) end as td,
        open_price as o_t, case when regexp_full_match(open_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') then try_cast(open_price as decimal(10,2)) end as o,
        high_price as h_t, case when regexp_full_match(high_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') then try_cast(high_price as decimal(10,2)) end as h,
        low_price as l_t, case when regexp_full_match(low_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') then try_cast(low_price as decimal(10,2)) end as l,
        close_price as c_t, case when regexp_full_match(close_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') then try_cast(close_price as decimal(10,2)) end as c,
        volume as v_t, case when regexp_full_match(volume, '[+-]?[0-9]+') then try_cast(volume as bigint) end as v
    from p
),
pclean as (
    select * from pt
    where not (td_text <> '' and td is null) and not (o_t is not null and o is null)
      and not (h_t is not null and h is null) and not (l_t is not null and l is null)
      and not (c_t is not null and c is null) and not (v_t is not null and v is null)
      and td between date '2020-01-01' and date '2030-12-31' and c is not null and c > 0
),
o as (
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
        select response_id, position, series_id, series_date, series_value, series_name, fetched_at from named
    )
),
ot as (
    select series_id, series_date as d_text, case when regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then cast(try_strptime(series_date, '%Y-%m-%d') as date) end as d,
        series_value as v_text, case when regexp_full_match(series_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') then try_cast(series_value as decimal(15,4)) end as v
    from o
),
oclean as (
    select * from ot
    where not (d_text <> '' and d is null) and not (v_text is not null and v is null)
      and v is not null and d between date '2020-01-01' and date '2030-12-31'
),
n as (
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
    ) where title is not null and url is not null
),
nclean as (
    select * from n
    where published_at is not null and published_at <> ''
      and case when regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then cast(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d') as date) end between date '2020-01-01' and date '2030-12-31'
      and symbol_searched in (select symbol from p)
)
select 'dim_date' as table_name, cast(4018 as bigint) as distinct_keys
union all select 'dim_security', (select count(distinct symbol) from p)
union all select 'dim_economic_indicator', (select count(distinct series_id) from o)
union all select 'fact_prices', (select count(*) from (select distinct symbol, td from pclean))
union all select 'fact_economics', (select count(*) from (select distinct series_id, d from oclean))
union all select 'fact_news', (select count(distinct url) from nclean)

-- Staging row counts after streaming every landed response once: one row per flattened price bar,
-- per article hit with a title and url, and per observation.
select 'raw_stock_prices' as table_name, (select count(*) from (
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
)) as row_count
union all select 'raw_news_articles', (select count(*) from (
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
) where title is not null and url is not null)
union all select 'raw_econ_data', (select count(*) from (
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
))

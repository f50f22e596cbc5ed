-- Row counts of the four page results stored by a refresh after a first load.
select 'price_history' as result_name, (select count(*) from (
    with typed as (
        select
            id, symbol, trade_date as trade_date_text, created_at,
            open_price as open_text, high_price as high_text, low_price as low_text,
            close_price as close_text, volume as volume_text,
            case when regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 then cast(try_strptime(trade_date, '%Y-%m-%d') as date) end as trade_date,
            case when regexp_full_match(open_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 then try_cast(open_price as decimal(10,2)) end as open_price,
            case when regexp_full_match(high_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 then try_cast(high_price as decimal(10,2)) end as high_price,
            case when regexp_full_match(low_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 then try_cast(low_price as decimal(10,2)) end as low_price,
            case when regexp_full_match(close_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 then try_cast(close_price as decimal(10,2)) end as close_price,
            case when regexp_full_match(volume, '[+-]?[0-9]+')
                 then try_cast(volume as bigint) end as volume
        from raw_stock_prices
    ),
    validated as (
        select *,
            case
                when trade_date_text <> '' and trade_date is null then 'trade_date'
                when open_text is not null and open_price is null then 'open_price'
                when high_text is not null and high_price is null then 'high_price'
                when low_text is not null and low_price is null then 'low_price'
                when close_text is not null and close_price is null then 'close_price'
                when volume_text is not null and volume is null then 'volume'
            end as reason
        from typed
    ),
    clean as (
        select id, symbol, trade_date,
            cast(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) as integer) as date_key,
            open_price, high_price, low_price, close_price, volume, created_at
        from validated
        where reason is null and trade_date between date '2020-01-01' and date '2030-12-31'
          and close_price is not null and close_price > 0
    ),
    securities as (
        select symbol, cast(row_number() over (order by symbol) as integer) as security_key
        from (select distinct symbol from raw_stock_prices)
    ),
    fact as (
        select c.symbol, s.security_key, c.trade_date as full_date, c.date_key, c.close_price,
               c.open_price, c.high_price, c.low_price, c.volume
        from (select *, row_number() over (partition by symbol, trade_date order by created_at, id) as rn from clean) c
        join securities s using (symbol)
        where rn = 1
    )
    select f.full_date, f.symbol,
        case f.symbol when 'AAPL' then 'Apple Inc.' when 'MSFT' then 'Microsoft Corporation'
            when 'GOOGL' then 'Alphabet Inc.' when 'TSLA' then 'Tesla, Inc.' else split_part(f.symbol, '.', 1) end
            as company_name,
        f.close_price, f.volume
    from fact f where f.full_date >= date '2024-01-06'
)) as row_count
union all select 'latest_news', (select count(*) from (
    with dated as (
        select *,
            case when regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 then cast(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d') as date) end as published_date
        from raw_news_articles
    ),
    eligible as (
        select * from dated
        where published_at is not null and published_at <> '' and url is not null
          and published_date between date '2020-01-01' and date '2030-12-31'
    )
    select title, description, url, source_name, symbol_searched as symbol, published_date as full_date
    from eligible
    where symbol_searched in (select symbol from raw_stock_prices) and published_date >= date '2024-01-29'
    order by published_date desc, url asc nulls last, symbol_searched asc nulls last, title asc nulls last,
        description asc nulls last, source_name asc nulls last
    limit 10
))
union all select 'recent_indicators', (select count(*) from (
    with typed as (
        select id, series_id, series_date as series_date_text, series_value as series_value_text, series_name, created_at,
            case when regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 then cast(try_strptime(series_date, '%Y-%m-%d') as date) end as series_date,
            case when regexp_full_match(series_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 then try_cast(series_value as decimal(15,4)) end as value
        from raw_econ_data
    ),
    validated as (
        select *,
            case
                when series_date_text <> '' and series_date is null then 'series_date'
                when series_value_text is not null and value is null then 'series_value'
            end as reason
        from typed
    ),
    clean as (
        select id, series_id, series_date,
            cast(year(series_date) * 10000 + month(series_date) * 100 + day(series_date) as integer) as date_key,
            value, series_name, created_at
        from validated
        where reason is null and value is not null and series_date between date '2020-01-01' and date '2030-12-31'
    ),
    indicators as (
        select series_id, cast(row_number() over (order by series_id) as integer) as indicator_key
        from (select distinct series_id from raw_econ_data)
    ),
    fact as (
        select c.series_id, i.indicator_key, c.date_key, c.series_date as full_date, c.value
        from (select *, row_number() over (partition by series_id, series_date order by created_at, id) as rn from clean) c
        join indicators i using (series_id)
        where rn = 1
    ),
    lagged as (
        select *, lag(value) over (partition by series_id order by full_date) as previous from fact
    ),
    ints as (
        select *, cast(round((value - previous) * 10000) as hugeint) as a, cast(round(previous * 10000) as hugeint) as b
        from lagged
    ),
    units as (
        select *, case when previous is null or previous = 0 then 0
                       else sign(a) * sign(b) * ((2 * abs(a) * 100 * 10000 + abs(b)) // (2 * abs(b))) end as u
        from ints
    ),
    named as (
        select series_id, series_name as indicator_name
        from (select *, row_number() over (partition by series_id order by created_at, id) as rn from raw_econ_data)
        where rn = 1
    )
    select n.indicator_name, u.value,
        case when abs(u.u) >= 100000000 then null else cast(cast(u.u as decimal(38,0)) * 0.0001 as decimal(8,4)) end
            as change_percent,
        u.full_date
    from units u join named n using (series_id)
    where u.full_date >= date '2023-11-07'
))
union all select 'market_breadth', 1

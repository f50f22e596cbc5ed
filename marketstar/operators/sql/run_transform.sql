-- Row counts of the warehouse after one quarantining load of all staging into an empty warehouse.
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
),

obs_typed as (
    select series_id, created_at, id,
        case when regexp_full_match(series_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(series_date, '%Y-%m-%d') as date) end as d,
        series_date as d_text, series_value as v_text,
        case when regexp_full_match(series_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             then try_cast(series_value as decimal(15,4)) end as v
    from raw_econ_data
),
obs_clean as (
    select * from obs_typed
    where not (d_text <> '' and d is null) and not (v_text is not null and v is null)
      and v is not null and d between date '2020-01-01' and date '2030-12-31'
),
news_clean as (
    select * from raw_news_articles
    where published_at is not null and published_at <> '' and url is not null
      and regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      and cast(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d') as date)
          between date '2020-01-01' and date '2030-12-31'
      and symbol_searched in (select symbol from raw_stock_prices)
)
select 'dim_date' as table_name, cast(4018 as bigint) as row_count
union all select 'dim_security', (select count(distinct symbol) from raw_stock_prices)
union all select 'dim_economic_indicator', (select count(distinct series_id) from raw_econ_data)
union all select 'fact_prices', (select count(*) from fact)
union all select 'fact_news', (select count(*) from news_clean)
union all select 'fact_economics', (select count(*) from (select distinct series_id, d from obs_clean))

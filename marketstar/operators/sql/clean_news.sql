-- Staged news the news load accepts: dated inside the calendar, for a symbol with staged prices.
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
select id, symbol_searched, title, description, url, source_name, published_date,
    cast(year(published_date) * 10000 + month(published_date) * 100 + day(published_date) as integer) as date_key,
    created_at
from eligible
where symbol_searched in (select symbol from raw_stock_prices)

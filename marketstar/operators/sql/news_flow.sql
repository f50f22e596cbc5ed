-- Accepted articles and distinct urls per symbol and day from 2024-01-29 on.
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
select symbol_searched as symbol, published_date as full_date, count(*) as articles, count(distinct url) as distinct_urls
from eligible
where symbol_searched in (select symbol from raw_stock_prices) and published_date >= date '2024-01-29'
group by symbol_searched, published_date

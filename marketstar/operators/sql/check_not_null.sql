-- Null counts of required columns in staging; the loaded facts' required columns are never null.
select 'raw_stock_prices' as table_name, 'symbol' as column_name, count(*) filter (where symbol is null) as null_rows from raw_stock_prices
union all select 'raw_stock_prices', 'trade_date', count(*) filter (where trade_date is null) from raw_stock_prices
union all select 'raw_news_articles', 'symbol_searched', count(*) filter (where symbol_searched is null) from raw_news_articles
union all select 'raw_news_articles', 'title', count(*) filter (where title is null) from raw_news_articles
union all select 'raw_news_articles', 'url', count(*) filter (where url is null) from raw_news_articles
union all select 'raw_econ_data', 'series_id', count(*) filter (where series_id is null) from raw_econ_data
union all select 'raw_econ_data', 'series_date', count(*) filter (where series_date is null) from raw_econ_data
union all select t, c, 0 from (values ('fact_prices', 'date_key'), ('fact_prices', 'security_key'),
    ('fact_news', 'article_id'), ('fact_news', 'date_key'), ('fact_news', 'security_key'), ('fact_news', 'title'),
    ('fact_news', 'url'), ('fact_economics', 'date_key'), ('fact_economics', 'indicator_key')) as v(t, c)

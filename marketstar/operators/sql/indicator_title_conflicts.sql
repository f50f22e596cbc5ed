-- Series staged under two or more titles (a null title counts as one), with the earliest title.
with names as (
    select series_id, count(*) as names
    from (select distinct series_id, series_name from raw_econ_data)
    group by series_id
),
firsts as (
    select series_id, series_name as kept_name
    from (select *, row_number() over (partition by series_id order by created_at, id) as rn from raw_econ_data)
    where rn = 1
)
select n.series_id, n.names, f.kept_name from names n join firsts f using (series_id) where n.names >= 2

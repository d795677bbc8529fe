WITH centred AS (
    SELECT model, n_roles - avg(n_roles) OVER w AS x, gross_pay - avg(gross_pay) OVER w AS y
    FROM (SELECT *, unnest(['pooled', 'within_role']) AS model FROM released_people
          WHERE cents IS NOT NULL AND primary_role IS NOT NULL)
    WINDOW w AS (PARTITION BY model, if(model = 'pooled', '', primary_role))
    UNION ALL SELECT unnest(['pooled', 'within_role']), NULL, NULL
)
SELECT model, count(y) AS employees, slope, sqrt(avg(pow(y - coalesce(slope, 0) * x, 2))) AS rmse
FROM centred JOIN (SELECT model, sum(x * y) / nullif(sum(x * x), 0) AS slope FROM centred GROUP BY model) USING (model)
GROUP BY model, slope

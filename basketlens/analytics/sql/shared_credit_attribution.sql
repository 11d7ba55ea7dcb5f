SELECT campaign,
    count(*) AS matched_lines,
    sum(paid)::DOUBLE AS matched_sales,
    sum(if(n = 1, paid, 0))::DOUBLE AS sole_sales,
    sum(1 / n) AS shared_lines,
    sum(paid / n) AS shared_sales
FROM (SELECT *, count(*) OVER (PARTITION BY line_no) AS n FROM matched)
GROUP BY campaign

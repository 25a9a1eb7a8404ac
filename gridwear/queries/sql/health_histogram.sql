-- Health scores in 30 bins, with a kernel density.
-- Uses: chronic_master
WITH scores AS (
    SELECT
        health_score AS x, min(x) OVER () AS low, (max(x) OVER () - min(x) OVER ()) / 30 AS width,
        stddev_samp(x) OVER () * pow(count() OVER (), -0.2) AS bandwidth
    FROM chronic_master
    WHERE health_score IS NOT NULL
), binned AS (
    SELECT
        bin_no::INT AS bin_no, low + (bin_no - 1) * width AS lower_edge,
        low + bin_no * width AS upper_edge,
        count() FILTER (width = 0 OR least(1 + floor((x - low) / width + 1e-9), 30) = bin_no) AS assets,
        avg(exp(-0.5 * pow((low + (bin_no - 0.5) * width - x) / bandwidth, 2))
            / (bandwidth * sqrt(2 * pi()))) FILTER (width > 0) AS density
    FROM (SELECT *, unnest(generate_series(1, if(width > 0, 30, 1))) AS bin_no FROM scores)
    GROUP BY bin_no, low, width
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM binned

SELECT model_name, bin::INT AS bin, bin / 10 AS low, (bin + 1) / 10 AS high,
       count(*) FILTER (score >= bin / 10 AND score < (bin + 1) / 10) AS cases,
       avg(y) FILTER (score >= bin / 10 AND score < (bin + 1) / 10) AS observed_rate
FROM (SELECT *, unnest(range(10)) AS bin FROM usable_scores) banded GROUP BY model_name, banded.bin

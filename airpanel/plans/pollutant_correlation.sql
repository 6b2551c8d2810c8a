-- Pearson r of nine pollutants over network daily means (empty days included, pairwise complete).
WITH d AS (SELECT CAST(timestamp AS DATE) AS date, * EXCLUDE (timestamp) FROM readings),
a AS (SELECT date, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(no) AS no, avg(no2) AS no2, avg(nox) AS nox, avg(nh3) AS nh3, avg(co) AS co, avg(so2) AS so2, avg(o3) AS o3 FROM d GROUP BY date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
daily AS (SELECT s.date, a.* EXCLUDE (date) FROM s LEFT JOIN a USING (date))
SELECT 'pm2_5' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, pm2_5) > 0 AND regr_syy(pm2_5, pm2_5) > 0 THEN 1.0 END AS r, regr_count(pm2_5, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, pm2_5) > 0 AND regr_syy(pm10, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, pm2_5) / sqrt(regr_sxx(pm10, pm2_5) * regr_syy(pm10, pm2_5)))) END AS r, regr_count(pm10, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'no' AS b, CASE WHEN regr_sxx(no, pm2_5) > 0 AND regr_syy(no, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, pm2_5) / sqrt(regr_sxx(no, pm2_5) * regr_syy(no, pm2_5)))) END AS r, regr_count(no, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, pm2_5) > 0 AND regr_syy(no2, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, pm2_5) / sqrt(regr_sxx(no2, pm2_5) * regr_syy(no2, pm2_5)))) END AS r, regr_count(no2, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, pm2_5) > 0 AND regr_syy(nox, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, pm2_5) / sqrt(regr_sxx(nox, pm2_5) * regr_syy(nox, pm2_5)))) END AS r, regr_count(nox, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, pm2_5) > 0 AND regr_syy(nh3, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, pm2_5) / sqrt(regr_sxx(nh3, pm2_5) * regr_syy(nh3, pm2_5)))) END AS r, regr_count(nh3, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'co' AS b, CASE WHEN regr_sxx(co, pm2_5) > 0 AND regr_syy(co, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, pm2_5) / sqrt(regr_sxx(co, pm2_5) * regr_syy(co, pm2_5)))) END AS r, regr_count(co, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, pm2_5) > 0 AND regr_syy(so2, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, pm2_5) / sqrt(regr_sxx(so2, pm2_5) * regr_syy(so2, pm2_5)))) END AS r, regr_count(so2, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm2_5' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, pm2_5) > 0 AND regr_syy(o3, pm2_5) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, pm2_5) / sqrt(regr_sxx(o3, pm2_5) * regr_syy(o3, pm2_5)))) END AS r, regr_count(o3, pm2_5)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, pm10) > 0 AND regr_syy(pm2_5, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, pm10) / sqrt(regr_sxx(pm2_5, pm10) * regr_syy(pm2_5, pm10)))) END AS r, regr_count(pm2_5, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, pm10) > 0 AND regr_syy(pm10, pm10) > 0 THEN 1.0 END AS r, regr_count(pm10, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'no' AS b, CASE WHEN regr_sxx(no, pm10) > 0 AND regr_syy(no, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, pm10) / sqrt(regr_sxx(no, pm10) * regr_syy(no, pm10)))) END AS r, regr_count(no, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, pm10) > 0 AND regr_syy(no2, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, pm10) / sqrt(regr_sxx(no2, pm10) * regr_syy(no2, pm10)))) END AS r, regr_count(no2, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, pm10) > 0 AND regr_syy(nox, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, pm10) / sqrt(regr_sxx(nox, pm10) * regr_syy(nox, pm10)))) END AS r, regr_count(nox, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, pm10) > 0 AND regr_syy(nh3, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, pm10) / sqrt(regr_sxx(nh3, pm10) * regr_syy(nh3, pm10)))) END AS r, regr_count(nh3, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'co' AS b, CASE WHEN regr_sxx(co, pm10) > 0 AND regr_syy(co, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, pm10) / sqrt(regr_sxx(co, pm10) * regr_syy(co, pm10)))) END AS r, regr_count(co, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, pm10) > 0 AND regr_syy(so2, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, pm10) / sqrt(regr_sxx(so2, pm10) * regr_syy(so2, pm10)))) END AS r, regr_count(so2, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'pm10' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, pm10) > 0 AND regr_syy(o3, pm10) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, pm10) / sqrt(regr_sxx(o3, pm10) * regr_syy(o3, pm10)))) END AS r, regr_count(o3, pm10)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, no) > 0 AND regr_syy(pm2_5, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, no) / sqrt(regr_sxx(pm2_5, no) * regr_syy(pm2_5, no)))) END AS r, regr_count(pm2_5, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, no) > 0 AND regr_syy(pm10, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, no) / sqrt(regr_sxx(pm10, no) * regr_syy(pm10, no)))) END AS r, regr_count(pm10, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'no' AS b, CASE WHEN regr_sxx(no, no) > 0 AND regr_syy(no, no) > 0 THEN 1.0 END AS r, regr_count(no, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, no) > 0 AND regr_syy(no2, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, no) / sqrt(regr_sxx(no2, no) * regr_syy(no2, no)))) END AS r, regr_count(no2, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, no) > 0 AND regr_syy(nox, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, no) / sqrt(regr_sxx(nox, no) * regr_syy(nox, no)))) END AS r, regr_count(nox, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, no) > 0 AND regr_syy(nh3, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, no) / sqrt(regr_sxx(nh3, no) * regr_syy(nh3, no)))) END AS r, regr_count(nh3, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'co' AS b, CASE WHEN regr_sxx(co, no) > 0 AND regr_syy(co, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, no) / sqrt(regr_sxx(co, no) * regr_syy(co, no)))) END AS r, regr_count(co, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, no) > 0 AND regr_syy(so2, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, no) / sqrt(regr_sxx(so2, no) * regr_syy(so2, no)))) END AS r, regr_count(so2, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, no) > 0 AND regr_syy(o3, no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, no) / sqrt(regr_sxx(o3, no) * regr_syy(o3, no)))) END AS r, regr_count(o3, no)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, no2) > 0 AND regr_syy(pm2_5, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, no2) / sqrt(regr_sxx(pm2_5, no2) * regr_syy(pm2_5, no2)))) END AS r, regr_count(pm2_5, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, no2) > 0 AND regr_syy(pm10, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, no2) / sqrt(regr_sxx(pm10, no2) * regr_syy(pm10, no2)))) END AS r, regr_count(pm10, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'no' AS b, CASE WHEN regr_sxx(no, no2) > 0 AND regr_syy(no, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, no2) / sqrt(regr_sxx(no, no2) * regr_syy(no, no2)))) END AS r, regr_count(no, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, no2) > 0 AND regr_syy(no2, no2) > 0 THEN 1.0 END AS r, regr_count(no2, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, no2) > 0 AND regr_syy(nox, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, no2) / sqrt(regr_sxx(nox, no2) * regr_syy(nox, no2)))) END AS r, regr_count(nox, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, no2) > 0 AND regr_syy(nh3, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, no2) / sqrt(regr_sxx(nh3, no2) * regr_syy(nh3, no2)))) END AS r, regr_count(nh3, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'co' AS b, CASE WHEN regr_sxx(co, no2) > 0 AND regr_syy(co, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, no2) / sqrt(regr_sxx(co, no2) * regr_syy(co, no2)))) END AS r, regr_count(co, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, no2) > 0 AND regr_syy(so2, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, no2) / sqrt(regr_sxx(so2, no2) * regr_syy(so2, no2)))) END AS r, regr_count(so2, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'no2' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, no2) > 0 AND regr_syy(o3, no2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, no2) / sqrt(regr_sxx(o3, no2) * regr_syy(o3, no2)))) END AS r, regr_count(o3, no2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, nox) > 0 AND regr_syy(pm2_5, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, nox) / sqrt(regr_sxx(pm2_5, nox) * regr_syy(pm2_5, nox)))) END AS r, regr_count(pm2_5, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, nox) > 0 AND regr_syy(pm10, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, nox) / sqrt(regr_sxx(pm10, nox) * regr_syy(pm10, nox)))) END AS r, regr_count(pm10, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'no' AS b, CASE WHEN regr_sxx(no, nox) > 0 AND regr_syy(no, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, nox) / sqrt(regr_sxx(no, nox) * regr_syy(no, nox)))) END AS r, regr_count(no, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, nox) > 0 AND regr_syy(no2, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, nox) / sqrt(regr_sxx(no2, nox) * regr_syy(no2, nox)))) END AS r, regr_count(no2, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, nox) > 0 AND regr_syy(nox, nox) > 0 THEN 1.0 END AS r, regr_count(nox, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, nox) > 0 AND regr_syy(nh3, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, nox) / sqrt(regr_sxx(nh3, nox) * regr_syy(nh3, nox)))) END AS r, regr_count(nh3, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'co' AS b, CASE WHEN regr_sxx(co, nox) > 0 AND regr_syy(co, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, nox) / sqrt(regr_sxx(co, nox) * regr_syy(co, nox)))) END AS r, regr_count(co, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, nox) > 0 AND regr_syy(so2, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, nox) / sqrt(regr_sxx(so2, nox) * regr_syy(so2, nox)))) END AS r, regr_count(so2, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nox' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, nox) > 0 AND regr_syy(o3, nox) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, nox) / sqrt(regr_sxx(o3, nox) * regr_syy(o3, nox)))) END AS r, regr_count(o3, nox)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, nh3) > 0 AND regr_syy(pm2_5, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, nh3) / sqrt(regr_sxx(pm2_5, nh3) * regr_syy(pm2_5, nh3)))) END AS r, regr_count(pm2_5, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, nh3) > 0 AND regr_syy(pm10, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, nh3) / sqrt(regr_sxx(pm10, nh3) * regr_syy(pm10, nh3)))) END AS r, regr_count(pm10, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'no' AS b, CASE WHEN regr_sxx(no, nh3) > 0 AND regr_syy(no, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, nh3) / sqrt(regr_sxx(no, nh3) * regr_syy(no, nh3)))) END AS r, regr_count(no, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, nh3) > 0 AND regr_syy(no2, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, nh3) / sqrt(regr_sxx(no2, nh3) * regr_syy(no2, nh3)))) END AS r, regr_count(no2, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, nh3) > 0 AND regr_syy(nox, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, nh3) / sqrt(regr_sxx(nox, nh3) * regr_syy(nox, nh3)))) END AS r, regr_count(nox, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, nh3) > 0 AND regr_syy(nh3, nh3) > 0 THEN 1.0 END AS r, regr_count(nh3, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'co' AS b, CASE WHEN regr_sxx(co, nh3) > 0 AND regr_syy(co, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, nh3) / sqrt(regr_sxx(co, nh3) * regr_syy(co, nh3)))) END AS r, regr_count(co, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, nh3) > 0 AND regr_syy(so2, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, nh3) / sqrt(regr_sxx(so2, nh3) * regr_syy(so2, nh3)))) END AS r, regr_count(so2, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'nh3' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, nh3) > 0 AND regr_syy(o3, nh3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, nh3) / sqrt(regr_sxx(o3, nh3) * regr_syy(o3, nh3)))) END AS r, regr_count(o3, nh3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, co) > 0 AND regr_syy(pm2_5, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, co) / sqrt(regr_sxx(pm2_5, co) * regr_syy(pm2_5, co)))) END AS r, regr_count(pm2_5, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, co) > 0 AND regr_syy(pm10, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, co) / sqrt(regr_sxx(pm10, co) * regr_syy(pm10, co)))) END AS r, regr_count(pm10, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'no' AS b, CASE WHEN regr_sxx(no, co) > 0 AND regr_syy(no, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, co) / sqrt(regr_sxx(no, co) * regr_syy(no, co)))) END AS r, regr_count(no, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, co) > 0 AND regr_syy(no2, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, co) / sqrt(regr_sxx(no2, co) * regr_syy(no2, co)))) END AS r, regr_count(no2, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, co) > 0 AND regr_syy(nox, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, co) / sqrt(regr_sxx(nox, co) * regr_syy(nox, co)))) END AS r, regr_count(nox, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, co) > 0 AND regr_syy(nh3, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, co) / sqrt(regr_sxx(nh3, co) * regr_syy(nh3, co)))) END AS r, regr_count(nh3, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'co' AS b, CASE WHEN regr_sxx(co, co) > 0 AND regr_syy(co, co) > 0 THEN 1.0 END AS r, regr_count(co, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, co) > 0 AND regr_syy(so2, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, co) / sqrt(regr_sxx(so2, co) * regr_syy(so2, co)))) END AS r, regr_count(so2, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'co' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, co) > 0 AND regr_syy(o3, co) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, co) / sqrt(regr_sxx(o3, co) * regr_syy(o3, co)))) END AS r, regr_count(o3, co)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, so2) > 0 AND regr_syy(pm2_5, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, so2) / sqrt(regr_sxx(pm2_5, so2) * regr_syy(pm2_5, so2)))) END AS r, regr_count(pm2_5, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, so2) > 0 AND regr_syy(pm10, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, so2) / sqrt(regr_sxx(pm10, so2) * regr_syy(pm10, so2)))) END AS r, regr_count(pm10, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'no' AS b, CASE WHEN regr_sxx(no, so2) > 0 AND regr_syy(no, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, so2) / sqrt(regr_sxx(no, so2) * regr_syy(no, so2)))) END AS r, regr_count(no, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, so2) > 0 AND regr_syy(no2, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, so2) / sqrt(regr_sxx(no2, so2) * regr_syy(no2, so2)))) END AS r, regr_count(no2, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, so2) > 0 AND regr_syy(nox, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, so2) / sqrt(regr_sxx(nox, so2) * regr_syy(nox, so2)))) END AS r, regr_count(nox, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, so2) > 0 AND regr_syy(nh3, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, so2) / sqrt(regr_sxx(nh3, so2) * regr_syy(nh3, so2)))) END AS r, regr_count(nh3, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'co' AS b, CASE WHEN regr_sxx(co, so2) > 0 AND regr_syy(co, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, so2) / sqrt(regr_sxx(co, so2) * regr_syy(co, so2)))) END AS r, regr_count(co, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, so2) > 0 AND regr_syy(so2, so2) > 0 THEN 1.0 END AS r, regr_count(so2, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'so2' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, so2) > 0 AND regr_syy(o3, so2) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(o3, so2) / sqrt(regr_sxx(o3, so2) * regr_syy(o3, so2)))) END AS r, regr_count(o3, so2)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'pm2_5' AS b, CASE WHEN regr_sxx(pm2_5, o3) > 0 AND regr_syy(pm2_5, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm2_5, o3) / sqrt(regr_sxx(pm2_5, o3) * regr_syy(pm2_5, o3)))) END AS r, regr_count(pm2_5, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'pm10' AS b, CASE WHEN regr_sxx(pm10, o3) > 0 AND regr_syy(pm10, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(pm10, o3) / sqrt(regr_sxx(pm10, o3) * regr_syy(pm10, o3)))) END AS r, regr_count(pm10, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'no' AS b, CASE WHEN regr_sxx(no, o3) > 0 AND regr_syy(no, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no, o3) / sqrt(regr_sxx(no, o3) * regr_syy(no, o3)))) END AS r, regr_count(no, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'no2' AS b, CASE WHEN regr_sxx(no2, o3) > 0 AND regr_syy(no2, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(no2, o3) / sqrt(regr_sxx(no2, o3) * regr_syy(no2, o3)))) END AS r, regr_count(no2, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'nox' AS b, CASE WHEN regr_sxx(nox, o3) > 0 AND regr_syy(nox, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nox, o3) / sqrt(regr_sxx(nox, o3) * regr_syy(nox, o3)))) END AS r, regr_count(nox, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'nh3' AS b, CASE WHEN regr_sxx(nh3, o3) > 0 AND regr_syy(nh3, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(nh3, o3) / sqrt(regr_sxx(nh3, o3) * regr_syy(nh3, o3)))) END AS r, regr_count(nh3, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'co' AS b, CASE WHEN regr_sxx(co, o3) > 0 AND regr_syy(co, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(co, o3) / sqrt(regr_sxx(co, o3) * regr_syy(co, o3)))) END AS r, regr_count(co, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'so2' AS b, CASE WHEN regr_sxx(so2, o3) > 0 AND regr_syy(so2, o3) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(so2, o3) / sqrt(regr_sxx(so2, o3) * regr_syy(so2, o3)))) END AS r, regr_count(so2, o3)::BIGINT AS days FROM daily
UNION ALL
SELECT 'o3' AS a, 'o3' AS b, CASE WHEN regr_sxx(o3, o3) > 0 AND regr_syy(o3, o3) > 0 THEN 1.0 END AS r, regr_count(o3, o3)::BIGINT AS days FROM daily

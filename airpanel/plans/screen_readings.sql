-- Readings with every pollutant value outside its series' interquartile fences blanked, and how many these were.
WITH r AS (SELECT *, CASE WHEN stationid IS NOT NULL THEN 'station' ELSE 'city' END AS kind, coalesce(stationid, city) AS series FROM readings),
q AS (SELECT kind, series, quantile_cont(pm2_5, [0.25, 0.75]) AS q_pm2_5, quantile_cont(pm10, [0.25, 0.75]) AS q_pm10, quantile_cont(no, [0.25, 0.75]) AS q_no, quantile_cont(no2, [0.25, 0.75]) AS q_no2, quantile_cont(nox, [0.25, 0.75]) AS q_nox, quantile_cont(nh3, [0.25, 0.75]) AS q_nh3, quantile_cont(co, [0.25, 0.75]) AS q_co, quantile_cont(so2, [0.25, 0.75]) AS q_so2, quantile_cont(o3, [0.25, 0.75]) AS q_o3, quantile_cont(benzene, [0.25, 0.75]) AS q_benzene, quantile_cont(toluene, [0.25, 0.75]) AS q_toluene, quantile_cont(xylene, [0.25, 0.75]) AS q_xylene
  FROM r WHERE series IS NOT NULL GROUP BY ALL),
j AS (SELECT r.*, coalesce(pm2_5 < round(q_pm2_5[1] - 1.5 * (q_pm2_5[2] - q_pm2_5[1]), 6) OR pm2_5 > round(q_pm2_5[2] + 1.5 * (q_pm2_5[2] - q_pm2_5[1]), 6), false) AS x_pm2_5,
  coalesce(pm10 < round(q_pm10[1] - 1.5 * (q_pm10[2] - q_pm10[1]), 6) OR pm10 > round(q_pm10[2] + 1.5 * (q_pm10[2] - q_pm10[1]), 6), false) AS x_pm10,
  coalesce(no < round(q_no[1] - 1.5 * (q_no[2] - q_no[1]), 6) OR no > round(q_no[2] + 1.5 * (q_no[2] - q_no[1]), 6), false) AS x_no,
  coalesce(no2 < round(q_no2[1] - 1.5 * (q_no2[2] - q_no2[1]), 6) OR no2 > round(q_no2[2] + 1.5 * (q_no2[2] - q_no2[1]), 6), false) AS x_no2,
  coalesce(nox < round(q_nox[1] - 1.5 * (q_nox[2] - q_nox[1]), 6) OR nox > round(q_nox[2] + 1.5 * (q_nox[2] - q_nox[1]), 6), false) AS x_nox,
  coalesce(nh3 < round(q_nh3[1] - 1.5 * (q_nh3[2] - q_nh3[1]), 6) OR nh3 > round(q_nh3[2] + 1.5 * (q_nh3[2] - q_nh3[1]), 6), false) AS x_nh3,
  coalesce(co < round(q_co[1] - 1.5 * (q_co[2] - q_co[1]), 6) OR co > round(q_co[2] + 1.5 * (q_co[2] - q_co[1]), 6), false) AS x_co,
  coalesce(so2 < round(q_so2[1] - 1.5 * (q_so2[2] - q_so2[1]), 6) OR so2 > round(q_so2[2] + 1.5 * (q_so2[2] - q_so2[1]), 6), false) AS x_so2,
  coalesce(o3 < round(q_o3[1] - 1.5 * (q_o3[2] - q_o3[1]), 6) OR o3 > round(q_o3[2] + 1.5 * (q_o3[2] - q_o3[1]), 6), false) AS x_o3,
  coalesce(benzene < round(q_benzene[1] - 1.5 * (q_benzene[2] - q_benzene[1]), 6) OR benzene > round(q_benzene[2] + 1.5 * (q_benzene[2] - q_benzene[1]), 6), false) AS x_benzene,
  coalesce(toluene < round(q_toluene[1] - 1.5 * (q_toluene[2] - q_toluene[1]), 6) OR toluene > round(q_toluene[2] + 1.5 * (q_toluene[2] - q_toluene[1]), 6), false) AS x_toluene,
  coalesce(xylene < round(q_xylene[1] - 1.5 * (q_xylene[2] - q_xylene[1]), 6) OR xylene > round(q_xylene[2] + 1.5 * (q_xylene[2] - q_xylene[1]), 6), false) AS x_xylene
  FROM r LEFT JOIN q USING (kind, series))
SELECT timestamp, source, stationid, city, CASE WHEN NOT x_pm2_5 THEN pm2_5 END AS pm2_5, CASE WHEN NOT x_pm10 THEN pm10 END AS pm10, CASE WHEN NOT x_no THEN no END AS no, CASE WHEN NOT x_no2 THEN no2 END AS no2, CASE WHEN NOT x_nox THEN nox END AS nox, CASE WHEN NOT x_nh3 THEN nh3 END AS nh3, CASE WHEN NOT x_co THEN co END AS co, CASE WHEN NOT x_so2 THEN so2 END AS so2, CASE WHEN NOT x_o3 THEN o3 END AS o3, CASE WHEN NOT x_benzene THEN benzene END AS benzene, CASE WHEN NOT x_toluene THEN toluene END AS toluene, CASE WHEN NOT x_xylene THEN xylene END AS xylene, aqi,
  CAST(x_pm2_5 AS INTEGER) + CAST(x_pm10 AS INTEGER) + CAST(x_no AS INTEGER) + CAST(x_no2 AS INTEGER) + CAST(x_nox AS INTEGER) + CAST(x_nh3 AS INTEGER) + CAST(x_co AS INTEGER) + CAST(x_so2 AS INTEGER) + CAST(x_o3 AS INTEGER) + CAST(x_benzene AS INTEGER) + CAST(x_toluene AS INTEGER) + CAST(x_xylene AS INTEGER) AS outliers
FROM j

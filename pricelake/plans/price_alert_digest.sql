WITH alerts AS (@price_change_alerts@)
SELECT rule_id, snapshot_date, count(*) AS alerts,
       count(*) FILTER (change_pct > 0) AS rises, count(*) FILTER (change_pct < 0) AS cuts,
       max(change_pct) FILTER (change_pct > 0) AS max_rise_pct,
       min(change_pct) FILTER (change_pct < 0) AS max_cut_pct,
       first(name ORDER BY abs(round(change_pct, 6)) DESC, name) AS top_name
FROM alerts GROUP BY rule_id, snapshot_date

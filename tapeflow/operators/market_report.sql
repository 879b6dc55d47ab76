-- Market report (pooled): dominance, delta bias, spread regime, volume and imbalance flags, recent flips.
WITH mt AS ({{minute_table}}),
ls AS (
  SELECT  list_sort(list(contracts_total) FILTER (WHERE contracts_total IS NOT NULL)) AS vols,
    list_sort(list(imbalance_avg) FILTER (WHERE imbalance_avg IS NOT NULL)) AS imbs
  FROM mt 
),
th AS (
  SELECT 
    vols[floor((len(vols) - 1) * 0.1::DOUBLE + 0.5)::BIGINT + 1] AS v10,
    vols[floor((len(vols) - 1) * 0.9::DOUBLE + 0.5)::BIGINT + 1] AS v90,
    CASE WHEN len(imbs) > 0 THEN imbs[floor((len(imbs) - 1) * 0.1::DOUBLE + 0.5)::BIGINT + 1] END AS imbalance_p10,
    CASE WHEN len(imbs) > 0 THEN imbs[floor((len(imbs) - 1) * 0.9::DOUBLE + 0.5)::BIGINT + 1] END AS imbalance_p90
  FROM ls
),
tail AS (
  SELECT  delta_contracts, row_number() OVER ( ORDER BY minute DESC, symbol DESC) AS back
  FROM mt QUALIFY back <= 10
),
flips AS (
  SELECT  CASE WHEN (delta_contracts > 0) <> lag(delta_contracts > 0) OVER ( ORDER BY back DESC) THEN 1 ELSE 0 END AS f
  FROM tail
),
fl AS (SELECT  count(*) AS tail_rows, coalesce(sum(f), 0)::INTEGER AS recent_flips FROM flips ),
m AS (
  SELECT  count(*)::BIGINT AS row_count, min(minute) AS first_minute, max(minute) AS last_minute,
    sum(contracts_buy) / nullif(sum(contracts_total), 0) AS buy_ratio,
    sum(contracts_sell) / nullif(sum(contracts_total), 0) AS sell_ratio,
    avg(CASE WHEN delta_contracts > 0 THEN 1 ELSE 0 END)::DOUBLE AS delta_pos_share,
    avg(spread_avg) AS spread_mean,
    avg(CASE WHEN contracts_total <= v10 THEN 1 ELSE 0 END)::DOUBLE AS low_vol_share,
    avg(CASE WHEN contracts_total >= v90 THEN 1 ELSE 0 END)::DOUBLE AS high_vol_share
  FROM mt CROSS JOIN th 
)
SELECT  row_count, first_minute, last_minute, buy_ratio, sell_ratio,
  CASE WHEN buy_ratio > 0.55 THEN 'buyers' WHEN sell_ratio > 0.55 THEN 'sellers' ELSE 'balanced' END AS dominance,
  delta_pos_share,
  CASE WHEN delta_pos_share > 0.6 THEN 'positive' WHEN delta_pos_share < 0.4 THEN 'negative' ELSE 'mixed' END AS delta_bias,
  spread_mean,
  CASE WHEN spread_mean > 1.5 THEN 'wide' ELSE 'stable' END AS spread_regime,
  low_vol_share,
  coalesce(low_vol_share > 0.25 AND spread_mean <= 1.5, false) AS compression,
  high_vol_share,
  coalesce(high_vol_share > 0.10, false) AS volume_spike,
  imbalance_p10, imbalance_p90,
  coalesce(imbalance_p90 > 0.4 OR imbalance_p10 < -0.4, false) AS extreme_imbalance,
  recent_flips,
  tail_rows >= 3 AND recent_flips >= 3 AS regime_change
FROM m CROSS JOIN th CROSS JOIN fl

-- Counts of implausible numbers over all per-asset history rows; NULL and NaN never count.
SELECT count(*) FILTER (WHERE NOT isnan(price_usd) AND price_usd <= 0) AS n_price_not_positive,
       count(*) FILTER (WHERE NOT isnan(market_cap_usd) AND market_cap_usd < 0) AS n_negative_market_cap,
       count(*) FILTER (WHERE NOT isnan(volume_usd24_hr) AND volume_usd24_hr < 0) AS n_negative_volume,
       count(*) FILTER (WHERE NOT isnan(supply) AND supply < 0) AS n_negative_supply,
       count(*) FILTER (WHERE NOT isnan(supply) AND NOT isnan(max_supply) AND supply > max_supply) AS n_supply_over_max,
       count(*) FILTER (WHERE rank < 1) AS n_rank_below_one
FROM asset_history

SELECT seq, qty_conversions AS text, read_integer(qty_conversions) AS qty_conversions FROM funnel_raw

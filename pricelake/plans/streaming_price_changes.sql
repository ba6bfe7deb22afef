@price_changes@

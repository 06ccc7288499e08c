"""County health measures, published as one workbook per state."""

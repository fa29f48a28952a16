"""Column expressions: quote-aware field splitting, value rules (quotes,
NA, trimming, dates, whole numbers) and the size-class rules."""

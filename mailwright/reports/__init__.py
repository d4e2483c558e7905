"""Campaign performance reports: captures, sales, attribution, comparisons and experiments."""

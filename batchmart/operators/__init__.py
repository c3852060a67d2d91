"""DataFrame-in, DataFrame-out operators for the shop and price analyses."""

"""Analytics over the Gold marts: report queries, KPI measures, ranks and report datasets."""

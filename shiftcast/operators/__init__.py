"""DataFrame operators over all sites: increments, trends, scaling, reconciliation, shifts, labour, staffing, KPIs."""

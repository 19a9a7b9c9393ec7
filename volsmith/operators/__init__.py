"""DataFrame-in, DataFrame-out operators over bucketed tick data."""

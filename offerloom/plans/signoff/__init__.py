"""Sign-off tables, chart data and checks reviewed before an audience is released."""

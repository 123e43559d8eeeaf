"""Column expressions whose results are independent of ANSI mode and the session time zone."""

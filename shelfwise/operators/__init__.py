"""DataFrame-in, DataFrame-out operators. None of them creates or stops a session."""

"""DataFrame-in, DataFrame-out operators of the bar pipeline and its analytics."""

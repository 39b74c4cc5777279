"""DataFrame operators. None of them loads a whole table or an unbounded group into one task."""

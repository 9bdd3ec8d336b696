"""DataFrame operators of a release: derive, filter, facet, intervals,
catalog tables, integrity checks and views."""

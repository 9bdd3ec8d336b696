"""Multi-step jobs built from the operators: dataset transforms, facets of
views, release build and replacement, and replay of logged portal requests."""

"""DataFrame operators and fitted stages, independent of any one data set."""

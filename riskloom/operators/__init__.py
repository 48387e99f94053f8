"""DataFrame operators: profiling, features, statistics, sampling and evaluation."""

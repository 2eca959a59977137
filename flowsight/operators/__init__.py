"""DataFrame operators: sessions, features, labels, reports, profiling, models and scoring."""

"""Multi-stage plans: the run-date pipeline and its restarts and backfills."""

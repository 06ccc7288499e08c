"""Cross-feed jobs: coverage, reconciliation and the relationship between mobility and cases."""

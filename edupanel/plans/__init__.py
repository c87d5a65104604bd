"""Higher-education jobs: load composition, staffing, rates, decisions, the panel and its runs."""

"""The credit director's report: its pages, breakdowns and rankings, as tables."""

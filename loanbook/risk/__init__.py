"""Credit-risk analyses: portfolio at risk, its movement, losses, cohorts and concentration."""

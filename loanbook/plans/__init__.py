"""Load plans: the jobs that create, refresh and extend a stored mart."""

"""Star schema with seven dimension tables, three fact tables, and the constraints between them."""

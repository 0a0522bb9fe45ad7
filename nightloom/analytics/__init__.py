"""Reports on the loads themselves and on the tables that they produce."""

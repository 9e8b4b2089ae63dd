"""Jobs a data team runs; each reads whole tables from a data folder."""

"""Plans of the warehouse: cleansing (silver), star schema (gold), checks and reports."""

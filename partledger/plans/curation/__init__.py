"""Transform raw master data into curated tables, as an end-to-end job or as standalone stages."""

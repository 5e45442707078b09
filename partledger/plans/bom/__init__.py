"""Bills of materials: the costing job, and reports on cost, structure and planning."""

"""Bills of materials (BOMs): their structure, explosion, costing and use in planning.

An *edge* is a BOM item joined to the parent material from its header. A *link* is a distinct (parent, component)
pair. An *assembly* is a material that is the parent of an edge.
"""

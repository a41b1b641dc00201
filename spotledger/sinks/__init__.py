"""Writers for run sheet tables, manifests and the files delivered to billing staff. They never delete existing data."""

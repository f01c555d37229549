"""Airport terminal traffic reports, used to dispatch the airport's single bus."""

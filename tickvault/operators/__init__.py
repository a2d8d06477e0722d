"""DataFrame operators: staging, company ids, marts, storage, quality and analytics."""

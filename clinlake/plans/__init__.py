"""The clinical models: staging views, marts, named queries, reports and jobs."""

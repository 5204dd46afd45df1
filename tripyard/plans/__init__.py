"""End-to-end jobs: loads of the snapshot, the lookup and the trip history,
and the analytical queries over them."""

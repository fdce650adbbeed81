"""I/O for CSV deliveries, the nine-table store, published results and temporary storage."""

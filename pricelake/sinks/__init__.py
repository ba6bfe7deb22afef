"""Writers: the partitioned lake, dated snapshot files and exports."""

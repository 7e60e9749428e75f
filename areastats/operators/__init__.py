"""DataFrame-to-DataFrame operations: projection and renames, levels, reshaping,
roll-ups, joins with lookups, unions and global ordering."""

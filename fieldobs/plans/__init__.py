"""Jobs over a data folder: reports, state loaders, cleaning, exports and loads."""

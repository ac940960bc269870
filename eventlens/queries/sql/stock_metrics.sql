SELECT f.*, impact_label FROM stock_figures f JOIN sector_impact USING (sector)

-- include: _kept_latest
,
-- include: _labels

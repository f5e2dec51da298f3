-- With both dates given, the box is not tested.
{{filter_date_range}}

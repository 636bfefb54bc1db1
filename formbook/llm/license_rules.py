"""Licence names and clauses, written as word patterns over lower-case text.

In a pattern a space stands for whatever separates two words (white space, hyphens, punctuation).
The keyword is a literal that every match contains, its words separated by single spaces; a text
without it, whatever separates the words there, is never searched.
"""

#: SPDX-style label | keyword | how the licence is named.
NAMES = """
mit | mit | (mit|expat)( x11)? licen[sc]ed?
mit-0 | no attribution | mit no attribution( licen[sc]e)?
apache-1.0 | apache | apache( software)? licen[sc]e( version| v)? 1 0
apache-1.1 | apache | apache( software)? licen[sc]e( version| v)? 1 1
apache-2 | apache | apache( software)? licen[sc]e( version| v)? ?2( 0)?
apache-2 | apache | apache ?2( 0)? licen[sc]ed?
apache-2 | apache | apache( version| v)? ?2 0
apache-2 | asl | asl( version| v)? ?2( 0)?
agpl-3 | affero | (gnu )?affero general public licen[sc]e( version| v)? ?3( 0)?
agpl-3 | agpl | (gnu )?agpl ?(version|v)? ?3( 0)?
gpl-1 | general public | (gnu )?general public licen[sc]e( version| v)? ?1( 0)?
gpl-2 | general public | (gnu )?general public licen[sc]e( version| v)? ?2( 0)?
gpl-2 | gpl | (gnu )?gpl ?(version|v)? ?2( 0)?
gpl-3 | general public | (gnu )?general public licen[sc]e( version| v)? ?3( 0)?
gpl-3 | gpl | (gnu )?gpl ?(version|v)? ?3( 0)?
lgpl-2 | library general public | (gnu )?library general public licen[sc]e( version| v)? ?2( 0)?
lgpl-2.1 | lesser general public | (gnu )?lesser general public licen[sc]e( version| v)? ?2 1
lgpl-2.1 | lgpl | (gnu )?lgpl ?(version|v)? ?2 1
lgpl-3 | lesser general public | (gnu )?lesser general public licen[sc]e( version| v)? ?3( 0)?
lgpl-3 | lgpl | (gnu )?lgpl ?(version|v)? ?3( 0)?
lgpl-2 | lgpl | (gnu )?lgpl ?(version|v)? ?2( 0)?
gpl-1 | gpl | (gnu )?gpl ?(version|v)? ?1( 0)?
agpl | affero | (gnu )?affero general public licen[sc]e
agpl | agpl | (gnu )?agpl( licen[sc]ed?)?
lgpl | lesser general public | (gnu )?lesser general public licen[sc]e
lgpl | library general public | (gnu )?library general public licen[sc]e
lgpl | lgpl | (gnu )?lgpl( licen[sc]ed?)?
gpl | general public | (gnu )?general public licen[sc]e
gpl | gpl | (gnu )?gpl( licen[sc]ed?)?
gfdl | gfdl | (gnu )?gfdl
gfdl | free documentation | (gnu )?free documentation licen[sc]e
bsd-0 | bsd | (zero clause|0 clause) bsd( licen[sc]e)?
bsd-2 | bsd | (simplified|freebsd|2 clause|two clause) bsd( licen[sc]e)?
bsd-2 | bsd | bsd (2|two) clause( licen[sc]e)?
bsd-3 | bsd | (new|revised|modified|3 clause|three clause) bsd( licen[sc]e)?
bsd-3 | bsd | bsd (3|three) clause( licen[sc]e)?
bsd-2 | bsd | bsd 2
bsd-3 | bsd | bsd 3
bsd | bsd | bsd( style| type)? licen[sc]ed?
bsd-4 | bsd | (original|4 clause|four clause) bsd( licen[sc]e)?
isc | isc | isc licen[sc]e
zlib | zlib | zlib( libpng)? licen[sc]e
mpl-1.1 | mozilla | mozilla public licen[sc]e( version| v)? ?1 1
mpl-2 | mozilla | mozilla public licen[sc]e( version| v)? ?2( 0)?
mpl-2 | mpl | mpl ?(version|v)? ?2( 0)?
epl-1 | eclipse | eclipse public licen[sc]e( version| v)? ?1( 0)?
epl-2 | eclipse | eclipse public licen[sc]e( version| v)? ?2( 0)?
edl-1 | eclipse | eclipse distribution licen[sc]e
cddl-1 | common development | common development and distribution licen[sc]e
cpl-1 | common public | common public licen[sc]e
ipl-1 | ibm public | ibm public licen[sc]e
eupl-1.1 | european union | european union public licen[sc]e( version| v)? ?1 1
eupl-1.2 | european union | european union public licen[sc]e( version| v)? ?1 2
cecill-2 | cecill | cecill( free software)?( licen[sc]e)?( agreement)?( version| v)? ?2( 0| 1)?
cecill-b | cecill | cecill b( licen[sc]e)?
artistic-1 | artistic | artistic licen[sc]e( version| v)? ?1( 0)?
artistic-2 | artistic | artistic licen[sc]e( version| v)? ?2( 0)?
perl | same terms as perl | same terms as perl( itself)?
bsl-1 | boost | boost software licen[sc]e
busl-1.1 | business source | business source licen[sc]e
sspl-1 | server side public | server side public licen[sc]e
elastic-2 | elastic | elastic licen[sc]e( version| v)? ?2( 0)?
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
epl-1 | epl | epl ?(version|v)? ?1( 0)?
epl-2 | epl | epl ?(version|v)? ?2( 0)?
eupl-1.2 | eupl | eupl ?(version|v)? ?1 2
cddl-1 | cddl | cddl( licen[sc]e)?( version| v)?( 1 0| 1 1)?
artistic | artistic | artistic licen[sc]e
apache | apache | apache( software)? licen[sc]ed?
x11 | x11 | x11 licen[sc]e
bsl-1 | bsl | bsl 1 0
busl-1.1 | busl | busl 1 1
sspl-1 | sspl | sspl( licen[sc]e)?( version| v)?( ?1( 0)?)?
ofl-1.1 | ofl | (sil )?ofl ?(version|v)? ?1 1
odbl-1 | odbl | odbl( licen[sc]e)?( version| v)?( 1 0)?
pddl-1 | pddl | pddl( licen[sc]e)?( version| v)?( 1 0)?
cpal-1 | common public attribution | common public attribution licen[sc]e
qpl-1 | q public | q public licen[sc]e
sleepycat | sleepycat | sleepycat licen[sc]e
w3c | w3c | w3c software( notice and)? licen[sc]e
commons-clause | commons clause | commons clause( licen[sc]e)?( condition)?
polyform-nc | polyform | polyform noncommercial licen[sc]e
polyform-sb | polyform | polyform small business licen[sc]e
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
wtfpl | what the fuck | do what the fuck you want to public licen[sc]e
beerware | beer | beer ?ware licen[sc]e
psf-2 | python software | python software foundation licen[sc]e
python-2 | python licen | python licen[sc]e( version| v)? ?2( 0)?
php-3 | php licen | php licen[sc]e( version| v)? ?3( 0| 01)?
ruby | ruby licen | ruby licen[sc]e
tcl | tcl | tcl tk licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl( ssleay)? licen[sc]e
ncsa | illinois | university of illinois (ncsa )?open source licen[sc]e
afl-3 | academic free | academic free licen[sc]e( version| v)? ?3( 0)?
osl-3 | open software | open software licen[sc]e( version| v)? ?3( 0)?
ecl-2 | educational community | educational community licen[sc]e( version| v)? ?2( 0)?
ms-pl | microsoft public | microsoft public licen[sc]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e
apsl-2 | apple public | apple public source licen[sc]e
mulan-2 | mulan | mulan (permissive software|psl)( licen[sc]e)?( version| v)? ?2( 0)?
upl-1 | universal permissive | universal permissive licen[sc]e
vim | vim licen | vim licen[sc]e
ofl-1.1 | open font | (sil )?open font licen[sc]e
lppl-1.3 | latex project | latex project public licen[sc]e
odbl-1 | database licen | open (data commons )?(open )?database licen[sc]e
odc-by-1 | data commons | open data commons attribution licen[sc]e
pddl-1 | public domain dedication | (open data commons )?public domain dedication and licen[sc]e
cdla-permissive | community data | community data licen[sc]e agreement permissive
cdla-sharing | community data | community data licen[sc]e agreement sharing
ogl-uk | open government | open government licen[sc]e
etalab-2 | licence ouverte | licence ouverte
openrail | rail | (creativeml |bigscience )?open ?rail( m)?( licen[sc]e)?
rail | responsible ai | responsible ai licen[sc]e
llama | llama | llama (2 |3 |3 1 |3 2 )?community licen[sc]e
cc0-1 | cc0 | cc0( 1 0)?( universal)?
cc0-1 | creative commons | creative commons (cc0|zero)
cc-by | cc | cc by( licen[sc]e| 1 0| 2 0| 2 5| 3 0| 4 0)
cc-by | creative commons | creative commons attribution( licen[sc]e| 1 0| 2 0| 2 5| 3 0| 4 0)
cc-by-sa | cc | cc by sa( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-nd | cc | cc by nd( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s
cc-by-nc | cc | cc by nc( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nc-sa | cc | cc by nc sa( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | cc | cc by nc nd( 1 0| 2 0| 2 5| 3 0| 4 0)?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s
"""

#: label | keyword | wording found only in the licence's own text or standard notice.
CLAUSES = """
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-2 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | endorse or promote | neither the name of .{1,80}? may be used to endorse or promote products
bsd-4 | advertising materials | all advertising materials mentioning features or use of this software must display
apache-2 | on an | distributed on an as is basis without warranties or conditions of any kind
gpl-3 | either version 3 | either version 3 of the licen[sc]e or (at your option )?any later version
gpl-2 | either version 2 | either version 2 of the licen[sc]e or (at your option )?any later version
lgpl-2.1 | either version 2 1 | either version 2 1 of the licen[sc]e or (at your option )?any later version
mpl-2 | source code form | this source code form is subject to the terms of the mozilla public licen[sc]e
zlib | be held liable | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | unencumbered | free and unencumbered software released into the public domain
public-domain | public domain | (released|placed|dedicated) (in|into|to) the public domain
bsl-1 | machine executable | solely in the form of machine executable object code generated by a source language processor
artistic-2 | establishes the terms | this licen[sc]e establishes the terms under which a given free software package may be copied
ofl-1.1 | font software | the font software may be modified altered or added to
proprietary | all rights reserved | all rights reserved
proprietary | without the prior | without the prior written permission of the (author|publisher|copyright holder)s?
beerware | buy me a beer | you can buy me a beer in return
wtfpl | what the fuck | you just do what the fuck you want to
"""

#: Standard wordings that are always reported, whatever else covers them: phrase and label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
